"""SentencePiece encoding and decoding with a batched Viterbi search."""
