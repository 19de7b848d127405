"""Jobs: each reads the tables it needs from a folder and returns its result DataFrame.

Every job has the signature ``job(spark, tables_dir) -> DataFrame`` and composes
operators into one lazy plan; nothing runs until the caller acts on the result.
"""
