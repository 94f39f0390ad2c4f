"""Readers and writers: chunk records, manifests, papers, questions, reports and the stored index."""
