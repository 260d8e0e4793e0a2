"""Analysis operators. Each takes DataFrames and returns a DataFrame.

``docs`` always refers to weekly documents with the :data:`marquee.schemas.WEEK_DOCS` schema.
"""
