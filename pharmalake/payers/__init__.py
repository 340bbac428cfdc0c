"""Medicare Part D drug plans: quarterly releases, pharmacy networks, cost sharing and prices."""
