"""Table operators shared by the jobs: joins, dense ids, keyed loads, column rules."""
