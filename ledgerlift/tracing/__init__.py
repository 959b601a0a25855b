"""Debug views that run each extract rule in isolation, showing source ids and raw values with its result.

Published tables include neither. These views answer "why is this row missing?" (``rows``), "what did
it join to?" (``links``) and "where does this value come from?" (``values``), using the same
functions as the extracts.
"""
