"""Predictive models fitted on historical counters and task runs."""
