"""Income and unemployment time series per place, and their relationship to asking prices."""
