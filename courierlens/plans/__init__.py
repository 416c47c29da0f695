"""Report plans: KPIs, trends, rankings, root-cause breakdowns, scores, checks."""
