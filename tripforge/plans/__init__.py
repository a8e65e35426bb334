"""Jobs that compose the operators into tables and reports, one function per query."""
