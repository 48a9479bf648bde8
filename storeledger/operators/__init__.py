"""DataFrame-to-DataFrame operators: cleaning, KPIs, trends, audits and reports."""
