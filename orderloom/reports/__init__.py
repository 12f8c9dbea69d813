"""Business reports. Each takes a session and a source, and returns a DataFrame.

Given a warehouse they read its published marts, and its staging views for details that the marts
lack; those views show every load, checked or not. Given exported raw tables they work out just the
columns of the marts that they use.
"""
