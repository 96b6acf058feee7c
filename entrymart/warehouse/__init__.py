"""The batch job: build and validate the star schema, publish it, and load the warehouse."""
