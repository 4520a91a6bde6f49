"""Jobs: each public function takes (spark, tables_dir) and returns a lazy DataFrame.

``tables_dir`` is a warehouse folder with one ``<table>.parquet`` dataset per
table. Jobs that write output take an output folder as well, or use a fresh
folder under the session's shared checkpoint folder.
"""
