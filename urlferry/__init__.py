"""urlferry: bulk URL ingestion on Spark.

Read URL manifests (text files or any DataFrame column), validate and name
the URLs, plan what each file needs against its destination, copy the bytes
in parallel from the executors into shared storage, and report per file.
Around the copy job sit the reports a data team runs on its inputs and logs:
manifest quality, transfer-log analytics, destination audits and streaming
ingestion of the same tables.
"""
