"""Ready-to-run jobs: each is a function of a Spark session and an input tables folder."""
