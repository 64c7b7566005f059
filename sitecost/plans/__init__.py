"""Reports, report stages, summaries and maintenance jobs built from the operators."""
