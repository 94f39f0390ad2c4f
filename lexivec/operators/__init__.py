"""DataFrame-to-DataFrame operators: chunking, vocabulary, search, vectors, relations and RAG."""
