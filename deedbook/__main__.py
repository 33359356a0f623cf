from deedbook.cli import main

raise SystemExit(main())
