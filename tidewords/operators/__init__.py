"""DataFrame operators: sketches, filters, top-k, entities, documents, search."""
