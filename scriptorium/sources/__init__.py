"""Where data comes from: folders of files, the document topic and consumer
offset state.  The topic has two transports with the same columns: Kafka,
and a folder of Parquet files written by ``sinks.topic``."""
