"""Business reports on revenue, delivery and prices. Fact-based reports read a source or the stored silver layer."""
