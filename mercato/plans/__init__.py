"""The warehouse builds: silver cleaning, the gold star schema, analyses and checks."""
