"""Relational operators: DataFrame-to-DataFrame functions of the pipeline."""
