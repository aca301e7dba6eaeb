"""Named analyses, report tables and batch jobs built from the operators."""
