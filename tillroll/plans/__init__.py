"""The analyses and reports. Every function takes DataFrames (``lines`` is
always the current order lines, see ``tillroll.operators.current_lines``) and
parameters, and returns one lazy DataFrame; none collects data, caches or
creates a session."""
