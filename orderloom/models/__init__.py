"""The staging models and the marts built from them."""
