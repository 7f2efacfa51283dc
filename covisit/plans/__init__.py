"""Whole jobs over a folder of input tables.

Every public function named after a job takes ``(spark, tables_dir)``, reads
the tables it needs from ``tables_dir`` and returns the job's result as a
DataFrame.  Jobs that store stages or documents write them below the
cluster's checkpoint folder (see ``covisit.session.scratch_dir``) and return
what they read back, so the result is the stored output.  The functions
named ``run_*`` are the reusable job bodies with explicit input and output
locations.
"""
