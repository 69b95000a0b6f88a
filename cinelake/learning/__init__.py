"""Models trained on documents and genres: rating, revenue and genre prediction, user clustering and topics."""
