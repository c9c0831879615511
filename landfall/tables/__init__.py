"""Write, merge, register and maintain bronze tables."""
