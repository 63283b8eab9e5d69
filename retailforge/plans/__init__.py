"""Silver and gold jobs, reports, the full refresh and their entry points."""
