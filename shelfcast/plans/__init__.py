"""Jobs over a folder of input tables.

Each public function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns its result as a DataFrame.  Jobs that keep a table write it
under the session's output folder (:func:`shelfcast.session.output_root`) and return
it read back, so the result is durable and its lineage is short.

The ``*_SQL`` constants beside the jobs state the same results as DuckDB SQL over the
input tables registered as views under their own names; the tests compare both.
"""
