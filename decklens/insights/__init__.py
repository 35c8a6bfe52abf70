"""The eight standard game insights, as raw metrics and formatted reports."""
