"""Batch jobs that execute query plans and publish the results to an output directory."""
