"""Readers for messages, rules, cohorts, history, review verdicts and label codes."""
