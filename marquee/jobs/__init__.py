"""Batch jobs that refresh the store and publish the data shown on the pages."""
