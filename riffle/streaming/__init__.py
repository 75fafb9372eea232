"""Structured Streaming jobs built from the same operators as the stored-table jobs.

Every job takes a streaming DataFrame (a Kafka subscription, a socket, or a
stored archive replayed as files), output folders and a checkpoint folder, and
returns the started StreamingQuery. Progress lives in the checkpoint, so a job
restarted on the same checkpoint resumes after the last finished batch.
"""
