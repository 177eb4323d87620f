"""Assembled plans: the metrics report and the jobs over folders of tables."""
