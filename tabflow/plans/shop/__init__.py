"""Shop recommendations: co-occurrence, matrix factorisation, classifier-based reranking and streaming."""
