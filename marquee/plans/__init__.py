"""Query patterns shared by the operators, designed so that a skewed key cannot overload a single task."""
