"""Readers and writers: topic archive, stream records, files, JDBC and envelopes."""
