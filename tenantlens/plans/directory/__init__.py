"""Plans for directory data: users, applications, sign-ins and the administrative audit log."""
