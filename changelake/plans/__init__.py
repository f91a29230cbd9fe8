"""Jobs composed from the operators: each reads the shop tables or message
logs under a folder and returns its result as a DataFrame."""
