"""Where results go: the text dump, the document topic, partitioned tables
and the document archive.  Writes that can be repeated (reruns, replayed
micro-batches) are idempotent."""
