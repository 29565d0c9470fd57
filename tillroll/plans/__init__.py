"""The jobs, grouped by business area.  Each takes a ``Tables`` bundle."""
