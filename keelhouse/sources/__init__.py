"""Where rows come from: the stored tables and the landing area of feed files."""
