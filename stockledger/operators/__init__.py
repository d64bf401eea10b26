"""Lazy DataFrame operators: cleaning, matching, reports and audits."""
