"""Daily report feeds, each defining how its payloads are validated and converted to rows."""
