-- include: token_vectors_global
SELECT token, vec FROM token_vectors_global
