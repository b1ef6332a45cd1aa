"""Named queries: every job and operator, set up for the autumn 2022 study of the app.

Each takes a session and the folder of the app's tables and returns its result, which makes them worked
examples and regression tests at once. Those that store something do so in a new folder inside the shared one.
Beside most of them lies a DuckDB statement of the same name that computes the same result independently.
"""
