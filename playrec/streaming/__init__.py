"""Structured Streaming jobs over the topic message stream.

Every job reads messages (Kafka or a folder in the message-log shape),
keeps its progress in a checkpoint below the shared checkpoint folder and
can run continuously or, with ``availableNow``, until it has caught up.
"""
