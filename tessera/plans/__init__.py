"""Domain jobs: cars, cafes, workforce, delivery and payments."""
