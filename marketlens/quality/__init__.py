"""Data quality: test definitions, test reports and audits of failing rows."""
