"""Preparation of training text: filtering, de-duplication, decontamination,
tokenising and packing of a ``documents(doc_id, text, ...)`` table."""
