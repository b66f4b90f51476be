"""Player careers, championships and rivalries. Players are identified by account id."""
