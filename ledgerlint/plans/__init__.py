"""Reports and jobs over the job's tables.

Reports are functions of ``(spark, tables_dir)``: they read the tables they
need from that folder and return a DataFrame.  The jobs (``table_flow``,
``file_flow``, ``backfill``) take DataFrames and a state folder they own, and
each also has a function of ``(spark, tables_dir)`` that runs it from the
stored tables in a fresh folder under the session's checkpoint folder.  Where
a report's result can be stated in plain SQL, the SQL sits beside it as a
constant named for what it computes; tests compare the two.
"""
