"""Food and channel reports, implemented as transformations of fact or mention DataFrames."""
