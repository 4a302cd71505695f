"""Data quality audits that report issues in the source data and the effects of cleaning."""
