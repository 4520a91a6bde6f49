"""Table-level operators shared by the jobs: joins, ranking, runs, graphs."""
