"""DataFrame -> DataFrame operators; each works on batch and, where noted, streaming input."""
