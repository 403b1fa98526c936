"""End-to-end plans composed from the operators, and the table jobs built on them."""
