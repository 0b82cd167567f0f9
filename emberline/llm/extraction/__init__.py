"""Main content extraction from web pages, using a recurrent network to classify text blocks."""
