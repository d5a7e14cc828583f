"""End-to-end jobs over a source folder.

Each job takes ``(spark, source_dir)`` and returns a lazy DataFrame (jobs
that must write reports write them first and return what they wrote).  The
column lists and arguments of the jobs describe the retail bank's core tables
(``persons``, ``accounts``, ``transfers``, ``branches``, ``declared_keys``,
``check_rules``) that this library is set up to audit.
"""
