"""Jobs on futures tick data. :mod:`tapeloom.sources.tape` defines which lines count as trades."""
