"""Jobs that read inputs, apply the operators, write the results and log each run."""
