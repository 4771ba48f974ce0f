"""Model-fitting jobs. They use the same calling convention as :mod:`tapeloom.plans`."""
