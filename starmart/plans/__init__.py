"""The DVD-rental warehouse: staging, dimensions, facts, reports, checks and jobs."""
