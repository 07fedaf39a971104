"""Jobs over the three graphs: routes and places, pages and links, people."""
