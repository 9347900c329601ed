"""Cleaning plans, the standard cleans, rule-chosen plans and quality reports."""
