"""The analyses: pure ``DataFrame -> DataFrame`` functions plus, for each, a
``run_*`` function that reads the tables of a data folder and applies it."""
